-- Every registered version of 'temp_anomaly_clf' evaluated on the labelled rows.
with versions as (
    select version, intercept,
           coalesce(coefficients[list_position(features, 'ambient_temperature')], 0) as w_t,
           coalesce(coefficients[list_position(features, 'ambient_humidity')], 0) as w_h
    from model_registry where name = 'temp_anomaly_clf'
), labelled as (
    select * from anomaly_training
    where ambient_temperature is not null and ambient_humidity is not null and anomaly is not null
), scored as (
    select v.version, l.anomaly as label,
           case when v.intercept + v.w_t * l.ambient_temperature + v.w_h * l.ambient_humidity > 0 then 1 else 0 end as prediction
    from versions v cross join labelled l
)
select version,
       count(*) filter (where label = prediction) / count(*) as accuracy,
       coalesce(count(*) filter (where prediction = 1 and label = 1) / nullif(count(*) filter (where prediction = 1), 0), 0) as precision_1,
       coalesce(count(*) filter (where prediction = 1 and label = 1) / nullif(count(*) filter (where label = 1), 0), 0) as recall_1,
       count(*) as n_rows
from scored
group by version
