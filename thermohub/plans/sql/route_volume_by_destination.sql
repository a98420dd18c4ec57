-- Deliveries, distinct messages and bytes per routing destination and UTC hour.
with msg as (
    select distinct on (partition, "offset") partition, "offset", enqueued_time, source,
           coalesce(octet_length(body), 0) as b
    from hub_messages
), delivered as (
    select m.*, r.destination
    from msg m
    join message_routes r
      on m.source is not null
     and ((not ends_with(r.source_pattern, '*') and m.source = r.source_pattern)
          or (ends_with(r.source_pattern, '*')
              and starts_with(m.source, left(r.source_pattern, length(r.source_pattern) - 1))))
)
select destination, timezone('UTC', date_trunc('hour', timezone('UTC', enqueued_time))) as hour_start,
       count(*) as n_deliveries, count(distinct (partition, "offset")) as n_messages, sum(b)::bigint as bytes
from delivered
group by 1, 2
