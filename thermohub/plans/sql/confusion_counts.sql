-- True and false positives and negatives of the newest 'temp_anomaly_clf', all four cells present.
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
), labelled as (
    select a.ambient_temperature, a.ambient_humidity, a.anomaly as label,
           case when w.intercept + w.w_t * a.ambient_temperature + w.w_h * a.ambient_humidity > 0 then 1 else 0 end as prediction
    from anomaly_training a cross join weights w
    where a.ambient_temperature is not null and a.ambient_humidity is not null and a.anomaly is not null
), grid as (
    select l.label, p.prediction from (values (0), (1)) l(label) cross join (values (0), (1)) p(prediction)
)
select g.label::int as label, g.prediction::int as prediction, count(x.label) as n
from grid g left join labelled x on x.label = g.label and x.prediction = g.prediction
group by 1, 2
