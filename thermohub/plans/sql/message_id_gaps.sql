-- Gaps in direct devices' message numbers.
with ids as (
    select system_properties['iothub-connection-device-id'] as device_id,
           try(json_extract(try(decode(body)), '$.messageId')::bigint) as mid
    from hub_messages
    where coalesce(try(json_type(try(decode(body)))) = 'OBJECT', false)
      and try(json_type(try(decode(body)), '$.messageId')) in ('BIGINT', 'UBIGINT')
), ok as (
    select device_id, mid::int as mid from ids
    where device_id is not null and mid between -2147483648 and 2147483647
)
select device_id, count(*) as n_rows, count(distinct mid) as n_ids, min(mid) as min_id, max(mid) as max_id,
       (max(mid)::bigint - min(mid)::bigint + 1 - count(distinct mid))::bigint as n_missing
from ok group by 1
