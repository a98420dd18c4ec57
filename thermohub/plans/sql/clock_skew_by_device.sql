-- Arrival lag behind the device send time, per device.
with rows_ as (
    select distinct on (partition, "offset")
           system_properties['iothub-connection-device-id'] as device_id,
           (epoch_us(enqueued_time) - epoch_us(created_time)) / 1e6 as lag
    from hub_messages
    where created_time is not null
)
select device_id, count(*) as n_messages, min(lag) as min_lag, max(lag) as max_lag, avg(lag) as avg_lag,
       count(*) filter (where lag < 0) as n_ahead,
       count(*) filter (where lag > 7200) as n_over_limit
from rows_
where device_id is not null
group by 1
