-- Runs of consecutive readings above 30 degrees per device, in arrival order.
with msg as (
    select partition, "offset", enqueued_time,
           system_properties['iothub-connection-device-id'] as device_id,
           try(decode(body)) as txt
    from hub_messages
), readings as (
    select distinct on (partition, "offset") partition, "offset", enqueued_time, device_id,
           try(json_extract(txt, '$.temperature')::double) as temperature
    from msg
    where device_id is not null
      and coalesce(try(json_type(txt)) = 'OBJECT', false)
      and coalesce(try(json_type(txt, '$.temperature')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      and coalesce(try(json_type(txt, '$.humidity')) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
      and not isnan(try(json_extract(txt, '$.temperature')::double))
      and not isnan(try(json_extract(txt, '$.humidity')::double))
), marked as (
    select *,
           sum(case when temperature > 30 then 0 else 1 end) over (
               partition by device_id order by enqueued_time, partition, "offset"
               rows between unbounded preceding and current row) as run_id
    from readings
)
select device_id,
       min(enqueued_time) as episode_start,
       max(enqueued_time) as episode_end,
       count(*) as n_readings,
       max(temperature) as max_temperature
from marked
where temperature > 30
group by device_id, run_id
