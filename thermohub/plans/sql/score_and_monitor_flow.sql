-- Each gateway's newest 10 scored readings that reached the hub within the offline limit.
-- The link was down for the last six hours of the log.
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
), route as (
    select destination, source_pattern as pattern, rtrim(source_pattern, '*') as prefix from message_routes
), readings as (
    select s.*, w.intercept + w.w_t * temperature + w.w_h * humidity as margin
    from sensor_samples s cross join weights w
    where not starts_with(device_id, 'pi-th-') and not isnan(temperature) and not isnan(humidity)
      and exists (from route where contains(destination, 'telemetryInput')
                  and ('/messages/modules/thermo_reader/outputs/readings' = pattern
                       or ends_with(pattern, '*') and starts_with('/messages/modules/thermo_reader/outputs/readings', prefix)))
      and exists (from route where destination = '$upstream'
                  and ('/messages/modules/anomaly_scorer/outputs/upstream' = pattern
                       or ends_with(pattern, '*') and starts_with('/messages/modules/anomaly_scorer/outputs/upstream', prefix)))
), link as (
    select max(sampled_at) as up, max(sampled_at) - interval 6 hours as down from sensor_samples
)
select device_id, row_number() over (partition by device_id order by sampled_at desc, sample_id desc)::int as rank,
       sample_id, timezone('UTC', sampled_at) as point_time, temperature, humidity,
       case when margin > 0 then 1 else 0 end::int as prediction, 1 / (1 + exp(-abs(margin))) as probability
from readings cross join link
where sampled_at <= down or up - sampled_at <= interval 7200 seconds
qualify rank <= 10
