-- Usable readings at sensor fault values (85, -40, humidity over 100) per device and UTC day.
with msg as (
    select partition, "offset", enqueued_time, system_properties['iothub-connection-device-id'] as device_id,
           try(decode(body)) as txt
    from hub_messages
), readings as (
    select distinct on (partition, "offset") enqueued_time, device_id,
           try(json_extract(txt, '$.temperature')::double) as t, try(json_extract(txt, '$.humidity')::double) as h
    from msg
    where device_id is not null
      and coalesce(try(json_type(txt)) = 'OBJECT', false)
      and coalesce(try(json_type(txt, '$.temperature')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      and coalesce(try(json_type(txt, '$.humidity')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      and not isnan(try(json_extract(txt, '$.temperature')::double))
      and not isnan(try(json_extract(txt, '$.humidity')::double))
)
select device_id, cast(timezone('UTC', enqueued_time) as date) as day,
       count(*) as n_readings,
       count(*) filter (where t = 85.0) as n_temperature_85,
       count(*) filter (where t = -40.0) as n_temperature_minus_40,
       count(*) filter (where h > 100) as n_humidity_over_100,
       count(*) filter (where t in (85.0, -40.0) or h > 100) as n_faulty,
       count(*) filter (where t in (85.0, -40.0) or h > 100) / count(*) as fault_share
from readings
group by 1, 2
