-- Each device's most recent usable reading by arrival, with its reading count.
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
), ranked as (
    select *, row_number() over (partition by device_id order by enqueued_time desc, partition desc, "offset" desc) as rn,
           count(*) over (partition by device_id) as n_readings
    from readings
)
select device_id, enqueued_time, partition, "offset", temperature, humidity, n_readings
from ranked where rn = 1
