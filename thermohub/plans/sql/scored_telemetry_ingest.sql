-- The curated table of the gateways' scored messages (bodies with a 'prediction' key).
with msg as (
    select enqueued_time, system_properties['iothub-connection-device-id'] as device_id, try(decode(body)) as txt
    from hub_messages
), typed as (
    select *, try(json_type(txt, '$.prediction')) as p_t, try(json_type(txt, '$.probability')) as pr_t,
           try(json_type(txt, '$.temperature')) as t_t, try(json_type(txt, '$.humidity')) as h_t,
           try(json_type(txt, '$.timestamp')) as ts_t
    from msg
    where coalesce(try(json_type(txt)) = 'OBJECT', false) and try(json_type(txt, '$.prediction')) is not null
)
select cast(timezone('UTC', enqueued_time) as date) as date_enqueued,
       hour(timezone('UTC', enqueued_time))::int as hour_enqueued,
       enqueued_time, device_id,
       case when ts_t = 'VARCHAR' then json_extract_string(txt, '$.timestamp') end as device_clock,
       case when t_t in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract(txt, '$.temperature')::double end as temperature,
       case when h_t in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract(txt, '$.humidity')::double end as humidity,
       case when p_t in ('BIGINT', 'UBIGINT') and try(json_extract(txt, '$.prediction')::bigint) between -2147483648 and 2147483647
            then json_extract(txt, '$.prediction')::int end as prediction,
       case when pr_t in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract(txt, '$.probability')::double end as probability
from typed
