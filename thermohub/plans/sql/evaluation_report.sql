-- The classification report of the newest 'temp_anomaly_clf' for run 'evaluation'.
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
), per_class as (
    select c, count(*) filter (where label = c and prediction = c) as tp,
           count(*) filter (where prediction = c) as predicted,
           count(*) filter (where label = c) as support
    from labelled, (select label as c from labelled union select prediction from labelled) classes
    group by c
), report as (
    select c, support,
           case when predicted = 0 then 0 else tp / predicted end as precision,
           case when support = 0 then 0 else tp / support end as recall
    from per_class
), report_f1 as (
    select *, case when precision + recall = 0 then 0 else 2 * precision * recall / (precision + recall) end as f1_score
    from report
), acc as (
    select count(*) filter (where label = prediction) / count(*) as a from labelled
)
select 'evaluation' as run_id, c::varchar as row_name, precision, recall, f1_score, support::double as support from report_f1
union all
select 'evaluation', 'accuracy', a, a, a, a from acc
union all
select 'evaluation', 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::double from report_f1
union all
select 'evaluation', 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1_score * support) / sum(support), sum(support)::double
from report_f1
