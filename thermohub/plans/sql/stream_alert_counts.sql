-- Final over-threshold reading counts and peaks per device and UTC hour.
with msg as (
    select partition, "offset", enqueued_time, system_properties['iothub-connection-device-id'] as device_id,
           try(decode(body)) as txt
    from hub_messages
), readings as (
    select distinct on (partition, "offset") partition, "offset", enqueued_time, device_id,
           try(json_extract(txt, '$.temperature')::double) as temperature,
           try(json_extract(txt, '$.humidity')::double) as humidity
    from msg
    where device_id is not null
      and coalesce(try(json_type(txt)) = 'OBJECT', false)
      and coalesce(try(json_type(txt, '$.temperature')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      and coalesce(try(json_type(txt, '$.humidity')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      and not isnan(try(json_extract(txt, '$.temperature')::double))
      and not isnan(try(json_extract(txt, '$.humidity')::double))
)
select device_id, timezone('UTC', date_trunc('hour', timezone('UTC', enqueued_time))) as hour_start,
       count(*) as n_alerts, max(temperature) as max_temperature
from readings where temperature > 30
group by 1, 2
