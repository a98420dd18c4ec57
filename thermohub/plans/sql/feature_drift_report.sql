-- Largest difference between the cumulative distributions of each day's readings and the training readings.
with msg as (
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
), live as (
    select cast(timezone('UTC', enqueued_time) as date) as day, unnest(['temperature', 'humidity']) as feature,
           unnest([temperature, humidity]) as value
    from readings
), training as (
    select feature, value
    from (select unnest(['temperature', 'humidity']) as feature,
                 unnest([ambient_temperature, ambient_humidity]) as value from anomaly_training)
    where value is not null and not isnan(value)
), days as (
    select day, feature, count(*) as n_live, avg(value) as mean_live from live group by all
), trained as (
    select feature, count(*) as n_training, avg(value) as mean_training from training group by all
), steps as (
    select day, feature, value, 1 as live, 0 as training from live
    union all
    select day, feature, value, 0, 1 from days join training using (feature)
), shares as (
    select day, feature, sum(live) over w as live, sum(training) over w as training
    from steps
    window w as (partition by day, feature order by value range between unbounded preceding and current row)
)
select day, feature, n_live, coalesce(n_training, 0) as n_training, mean_live, mean_training,
       max(abs(live / n_live - training / n_training)) as distance
from shares join days using (day, feature) left join trained using (feature)
group by all
