-- Share of each device's readings above 30 degrees, per UTC day.
with msg as (
    select partition, "offset", enqueued_time,
           system_properties['iothub-connection-device-id'] as device_id,
           try(decode(body)) as txt
    from hub_messages
), readings as (
    select distinct on (partition, "offset") partition, "offset", enqueued_time, device_id,
           try(json_extract(txt, '$.temperature')::double) as temperature
    from msg
    where device_id is not null
      and coalesce(try(json_type(txt)) = 'OBJECT', false)
      and coalesce(try(json_type(txt, '$.temperature')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      and coalesce(try(json_type(txt, '$.humidity')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      and not isnan(try(json_extract(txt, '$.temperature')::double))
      and not isnan(try(json_extract(txt, '$.humidity')::double))
)
select device_id,
       cast(timezone('UTC', enqueued_time) as date) as day,
       count(*) as n_readings,
       count(*) filter (where temperature > 30) as n_alerts,
       count(*) filter (where temperature > 30) / count(*) as alert_rate
from readings
group by 1, 2
