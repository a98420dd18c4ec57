-- Chart points of the busiest device (most messages, ties by id).
with busiest as (
    select system_properties['iothub-connection-device-id'] as device_id
    from hub_messages
    where system_properties['iothub-connection-device-id'] is not null
    group by 1 order by count(*) desc, 1 limit 1
), msg as (
    select partition, "offset", enqueued_time, try(decode(body)) as txt
    from hub_messages
    where system_properties['iothub-connection-device-id'] = (select device_id from busiest)
), typed as (
    select *, coalesce(try(json_type(txt)) = 'OBJECT', false) as obj,
           try(json_type(txt, '$.timestamp')) as ts_t,
           try(json_type(txt, '$.temperature')) as t_t, try(json_type(txt, '$.humidity')) as h_t
    from msg
)
select partition, "offset", enqueued_time,
       case when regexp_full_match(json_extract_string(txt, '$.timestamp'), '\d{4}-\d{1,2}-\d{1,2}\s+\d{1,2}:\d{1,2}:\d{1,2}')
            then try_strptime(regexp_replace(json_extract_string(txt, '$.timestamp'), '\s+', ' ', 'g'), '%Y-%m-%d %H:%M:%S')
       end as point_time,
       case when t_t in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract(txt, '$.temperature')::double end as temperature,
       case when h_t in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract(txt, '$.humidity')::double end as humidity
from typed
where obj and ts_t = 'VARCHAR'
