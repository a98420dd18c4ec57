-- A least-squares line through each device's anomaly verdicts, and the first day it reaches one half.
with model as (
    select arg_max(version, version) as version, arg_max(features, version) as features,
           arg_max(coefficients, version) as coefficients, arg_max(intercept, version) as intercept
    from model_registry where name = 'temp_anomaly_clf'
), weights as (
    select version, intercept,
           coalesce(coefficients[list_position(features, 'ambient_temperature')], 0) as w_t,
           list_position(features, 'ambient_temperature') is not null as uses_t,
           coalesce(coefficients[list_position(features, 'ambient_humidity')], 0) as w_h,
           list_position(features, 'ambient_humidity') is not null as uses_h
    from model
), msg as (
    select partition, "offset", enqueued_time, system_properties['iothub-connection-device-id'] as device_id,
           try(decode(body)) as txt
    from hub_messages
), readings as (
    select distinct on (partition, "offset") partition, "offset", enqueued_time, device_id,
           try(json_extract(txt, '$.temperature')::double) as temperature,
           try(json_extract(txt, '$.humidity')::double) as humidity
    from msg
    where coalesce(try(json_type(txt)) = 'OBJECT', false)
      and coalesce(try(json_type(txt, '$.temperature')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      and coalesce(try(json_type(txt, '$.humidity')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      and not isnan(try(json_extract(txt, '$.temperature')::double))
      and not isnan(try(json_extract(txt, '$.humidity')::double))
), scored as (
    select r.device_id, date_diff('day', date '2026-01-01', cast(timezone('UTC', r.enqueued_time) as date)) as x,
           case when w.intercept + w.w_t * r.temperature + w.w_h * r.humidity > 0 then 1 else 0 end as y
    from readings r cross join weights w
    where device_id is not null
), lines as (
    select device_id, count(*) as n_readings,
           case when min(x) < max(x) then regr_slope(y, x) end as slope,
           case when min(x) < max(x) then regr_intercept(y, x) end as start
    from scored
    group by 1
), newest as (
    select max(x) as x from scored
)
select device_id, n_readings, slope, start + slope * newest.x as level,
       (select min(date '2026-01-01' + (newest.x + d)::int) from range(366) t(d)
        where start + slope * (newest.x + d) >= 0.5 - 1e-9) as due_date
from lines cross join newest
