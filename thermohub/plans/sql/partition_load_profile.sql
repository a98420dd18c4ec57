-- Load per hub partition and UTC hour, with the busiest device's share.
with rows_ as (
    select partition,
           timezone('UTC', date_trunc('hour', timezone('UTC', enqueued_time))) as hour_start,
           system_properties['iothub-connection-device-id'] as device_id,
           coalesce(octet_length(body), 0) as b
    from hub_messages
), per_device as (
    select partition, hour_start, device_id, count(*) as n, sum(b) as b from rows_ group by 1, 2, 3
)
select partition, hour_start,
       sum(n)::bigint as n_rows,
       sum(b)::bigint as body_bytes,
       count(device_id) as n_devices,
       coalesce(max(n) filter (where device_id is not null), 0)::bigint as top_device_rows,
       coalesce(max(n) filter (where device_id is not null), 0) / sum(n) as top_device_share
from per_device
group by 1, 2
