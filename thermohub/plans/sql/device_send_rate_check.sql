-- Hourly message counts per device against its send-rate ceiling.
with rows_ as (
    select distinct on (partition, "offset")
           system_properties['iothub-connection-device-id'] as device_id, enqueued_time
    from hub_messages
), counts as (
    select device_id, timezone('UTC', date_trunc('hour', timezone('UTC', enqueued_time))) as hour_start,
           count(*) as n_messages
    from rows_ where device_id is not null group by 1, 2
)
select device_id, hour_start, n_messages,
       (case when starts_with(device_id, 'pi-th-') then 1800 else 3600 end)::bigint as ceiling,
       n_messages / (case when starts_with(device_id, 'pi-th-') then 1800 else 3600 end) as utilisation,
       n_messages > (case when starts_with(device_id, 'pi-th-') then 1800 else 3600 end) as over_ceiling
from counts
