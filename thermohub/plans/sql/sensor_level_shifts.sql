-- For each device and measure, the date whose split leaves the smallest squared error; every split is worked out from the values.
with msg as (
    select distinct on (partition, "offset") system_properties['iothub-connection-device-id'] as device_id,
           cast(timezone('UTC', enqueued_time) as date) as day, try(decode(body)) as txt
    from hub_messages
), vals as (
    select device_id, day, measure, try(json_extract(txt, '$.' || measure)::double) as v
    from msg cross join (values ('temperature'), ('humidity')) m(measure)
    where device_id is not null and coalesce(try(json_type(txt)) = 'OBJECT', false)
      and coalesce(try(json_type(txt, '$.' || measure)) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
), usable as (
    select * from vals where v is not null and not isnan(v)
), days as (
    select distinct device_id, measure, day as shift_date from usable
), splits as (
    select d.device_id, d.measure, d.shift_date,
           count(*) filter (u.day < d.shift_date) as n_before, count(*) filter (u.day >= d.shift_date) as n_after,
           avg(u.v) filter (u.day < d.shift_date) as mean_before, avg(u.v) filter (u.day >= d.shift_date) as mean_after,
           n_before * var_pop(u.v) filter (u.day < d.shift_date) + n_after * var_pop(u.v) filter (u.day >= d.shift_date) as error,
           count(*) * var_pop(u.v) as unsplit, min(u.v) = max(u.v) as constant
    from days d join usable u using (device_id, measure)
    group by 1, 2, 3
    having n_before > 0
), best as (
    select *, min(error) over (partition by device_id, measure) as least from splits
)
select distinct on (device_id, measure) device_id, measure, shift_date, n_before, n_after, mean_before, mean_after,
       case when constant then 0 else 1 - error / unsplit end as explained
from best where constant or error <= least + 1e-9 * unsplit
order by device_id, measure, shift_date
