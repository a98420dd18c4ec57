-- Every raw message as text with its position.
select partition, "offset", enqueued_time, system_properties['iothub-connection-device-id'] as device_id,
       decode(body) as body_text
from hub_messages
