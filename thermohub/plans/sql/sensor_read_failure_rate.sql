-- Failed sensor reads per device and UTC day, with the day's most frequent sensor.
with s as (
    select device_id, cast(timezone('UTC', sampled_at) as date) as day, sensor,
           temperature is null or humidity is null or isnan(temperature) or isnan(humidity) as failed
    from sensor_samples
), sensors as (
    select device_id, day, sensor, count(*) as n from s where sensor is not null group by 1, 2, 3
), top_sensor as (
    select device_id, day, arg_min(sensor, (-n, sensor)) as sensor from sensors group by 1, 2
), totals as (
    select device_id, day, count(*) as n_attempts, count(*) filter (where failed) as n_failed from s group by 1, 2
)
select t.device_id, t.day, ts.sensor, t.n_attempts, t.n_failed, t.n_failed / t.n_attempts as failure_rate
from totals t left join top_sensor ts using (device_id, day)
