-- Silences of more than 600 seconds, ended or still open when the newest message arrived.
with arrivals as (
    select distinct system_properties['iothub-connection-device-id'] as device_id, enqueued_time from hub_messages
), clock as (
    select max(enqueued_time) as now from arrivals
), next as (
    select *, lead(enqueued_time) over (partition by device_id order by enqueued_time) as following
    from arrivals where device_id is not null
)
select device_id, enqueued_time as last_seen, enqueued_time + interval 600 seconds as alert_time
from next cross join clock
where coalesce(following, now) > enqueued_time + interval 600 seconds
