-- Newest 'temp_anomaly_clf' applied to every labelled row: margin, class and confidence.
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
), scored as (
    select a.row_id,
           w.intercept
             + case when w.uses_t then w.w_t * a.ambient_temperature else 0 end
             + case when w.uses_h then w.w_h * a.ambient_humidity else 0 end as margin
    from anomaly_training a cross join weights w
)
select row_id, margin, case when margin is null then null when margin > 0 then 1 else 0 end::int as prediction,
       1 / (1 + exp(-abs(margin))) as probability
from scored
