-- Final first and last arrival and message total per device.
select device_id, min(enqueued_time) as first_seen, max(enqueued_time) as last_seen, count(*) as n_messages
from (
    select distinct on (partition, "offset") system_properties['iothub-connection-device-id'] as device_id, enqueued_time
    from hub_messages
)
where device_id is not null
group by 1
