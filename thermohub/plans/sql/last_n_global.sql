-- The newest 10 chart points by arrival across all devices.
with msg as (
    select partition, "offset", enqueued_time, system_properties['iothub-connection-device-id'] as device_id,
           try(decode(body)) as txt
    from hub_messages
), typed as (
    select *, coalesce(try(json_type(txt)) = 'OBJECT', false) as obj,
           try(json_type(txt, '$.timestamp')) as ts_t,
           try(json_type(txt, '$.temperature')) as t_t, try(json_type(txt, '$.humidity')) as h_t
    from msg
), points as (
    select distinct on (partition, "offset") partition, "offset", enqueued_time, device_id,
           try_strptime(regexp_replace(json_extract_string(txt, '$.timestamp'), '\s+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') as point_time,
           json_extract(txt, '$.temperature')::double as temperature,
           json_extract(txt, '$.humidity')::double as humidity
    from typed
    where obj and ts_t = 'VARCHAR'
      and regexp_full_match(json_extract_string(txt, '$.timestamp'), '\d{4}-\d{1,2}-\d{1,2}\s+\d{1,2}:\d{1,2}:\d{1,2}')
      and t_t in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') and h_t in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
), ranked as (
    select *, row_number() over (order by enqueued_time desc, partition desc, "offset" desc) as rank
    from points
    where point_time is not null
)
select rank::int as rank, device_id, partition, "offset", enqueued_time, point_time, temperature, humidity
from ranked
where rank <= 10
