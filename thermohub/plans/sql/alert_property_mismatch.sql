-- Direct devices' own temperatureAlert property checked against the rule temperature > 30.
with msg as (
    select partition, "offset", system_properties['iothub-connection-device-id'] as device_id,
           properties['temperatureAlert'] as sent, try(decode(body)) as txt
    from hub_messages
), readings as (
    select distinct on (partition, "offset") device_id, sent,
           case when try(json_extract(txt, '$.temperature')::double) > 30 then 'true' else 'false' end as rule
    from msg
    where sent is not null
      and coalesce(try(json_type(txt)) = 'OBJECT', false)
      and coalesce(try(json_type(txt, '$.temperature')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      and coalesce(try(json_type(txt, '$.humidity')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      and not isnan(try(json_extract(txt, '$.temperature')::double))
      and not isnan(try(json_extract(txt, '$.humidity')::double))
)
select device_id, count(*) as n_flagged_readings,
       count(*) filter (where sent <> rule) as n_mismatches,
       count(*) filter (where sent = 'true' and rule = 'false') as n_false_alerts,
       count(*) filter (where sent = 'false' and rule = 'true') as n_missed_alerts
from readings
group by 1
