-- Every message with its offline age and whether it exceeds 7,200 s.
select partition, "offset",
       system_properties['iothub-connection-device-id'] as device_id,
       enqueued_time, created_time,
       (epoch_us(enqueued_time) - epoch_us(created_time)) / 1e6 as age_seconds,
       coalesce((epoch_us(enqueued_time) - epoch_us(created_time)) / 1e6 > 7200, false) as expired
from hub_messages
