-- How often each gateway's on-device prediction agrees with the newest 'temp_anomaly_clf'.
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
), edge as (
    select distinct on (m.partition, m."offset") m.partition, m."offset", m.device_id,
           try(json_extract(m.txt, '$.prediction')::bigint) as edge_prediction, r.temperature, r.humidity
    from msg m join readings r on m.partition = r.partition and m."offset" = r."offset"
    where try(json_type(m.txt, '$.prediction')) in ('BIGINT', 'UBIGINT')
      and try(json_extract(m.txt, '$.prediction')::bigint) in (0, 1)
), scored as (
    select e.*, case when w.intercept + w.w_t * e.temperature + w.w_h * e.humidity > 0 then 1 else 0 end as cloud
    from edge e cross join weights w
)
select device_id, count(*) as n_scored, count(*) filter (where cloud = edge_prediction) as n_agree,
       count(*) filter (where cloud = edge_prediction) / count(*) as agreement_rate
from scored
group by 1
