-- Hourly temperature and humidity statistics of usable readings per device.
with msg as (
    select partition, "offset", enqueued_time,
           system_properties['iothub-connection-device-id'] as device_id,
           try(decode(body)) as txt
    from hub_messages
), parsed as (
    select *,
           coalesce(try(json_type(txt)) = 'OBJECT', false) as is_object,
           try(json_type(txt, '$.temperature')) as t_type,
           try(json_type(txt, '$.humidity')) as h_type,
           try(json_extract(txt, '$.temperature')::double) as temperature,
           try(json_extract(txt, '$.humidity')::double) as humidity
    from msg
), readings as (
    select distinct on (partition, "offset") *
    from parsed
    where is_object
      and t_type in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
      and h_type in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
      and not isnan(temperature) and not isnan(humidity)
)
select device_id,
       timezone('UTC', date_trunc('hour', timezone('UTC', enqueued_time))) as hour_start,
       count(*) as n_readings,
       min(temperature) as min_temperature,
       max(temperature) as max_temperature,
       avg(temperature) as avg_temperature,
       avg(humidity) as avg_humidity
from readings
group by 1, 2
