-- One line per UTC day: messages, devices, usable readings, rejects, mean temperature, alerts.
with msg as (
    select distinct on (partition, "offset") partition, "offset", enqueued_time,
           system_properties['iothub-connection-device-id'] as device_id,
           try(decode(body)) as txt
    from hub_messages
), parsed as (
    select *,
           coalesce(try(json_type(txt)) = 'OBJECT', false)
             and coalesce(try(json_type(txt, '$.temperature')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
             and coalesce(try(json_type(txt, '$.humidity')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
             and not isnan(try(json_extract(txt, '$.temperature')::double))
             and not isnan(try(json_extract(txt, '$.humidity')::double)) as ok,
           try(json_extract(txt, '$.temperature')::double) as t
    from msg
)
select cast(timezone('UTC', enqueued_time) as date) as day,
       count(*) as n_messages,
       count(distinct device_id) as n_devices,
       count(*) filter (where ok) as n_readings,
       count(*) filter (where not ok) as n_unusable,
       avg(t) filter (where ok) as avg_temperature,
       count(*) filter (where ok and t > 30) as n_alerts
from parsed
group by 1
