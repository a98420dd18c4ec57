-- Every labelled row marked usable for the fit or set aside with the first failing check.
select row_id, ambient_temperature, ambient_humidity, anomaly,
       reason is null as usable, reason
from (
    select *,
           case
               when ambient_temperature is null or ambient_humidity is null then 'null_feature'
               when isnan(ambient_temperature) or isnan(ambient_humidity) then 'nan_feature'
               when anomaly is null or anomaly not in (0, 1) then 'bad_label'
           end as reason
    from anomaly_training
)
