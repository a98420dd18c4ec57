-- Every message with its numeric temperature and whether it is strictly above 30.
with msg as (
    select partition, "offset", system_properties['iothub-connection-device-id'] as device_id,
           try(decode(body)) as txt
    from hub_messages
), vals as (
    select *,
           case when coalesce(try(json_type(txt)) = 'OBJECT', false)
                 and try(json_type(txt, '$.temperature')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                then json_extract(txt, '$.temperature')::double end as temperature
    from msg
)
select partition, "offset", device_id, temperature,
       coalesce(temperature > 30 and not isnan(temperature), false) as temperature_alert
from vals
