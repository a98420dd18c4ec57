-- Messages per device and UTC day beyond the 7,200 s offline limit.
with rows_ as (
    select distinct on (partition, "offset")
           system_properties['iothub-connection-device-id'] as device_id, enqueued_time,
           (epoch_us(enqueued_time) - epoch_us(created_time)) / 1e6 as age
    from hub_messages
)
select device_id, cast(timezone('UTC', enqueued_time) as date) as day,
       count(*) as n_messages,
       count(*) filter (where age > 7200) as n_expired,
       max(age) as max_age
from rows_
where device_id is not null
group by 1, 2
