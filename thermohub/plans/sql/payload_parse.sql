-- Every body parsed into the union of the known payload fields, with a malformed flag.
with msg as (
    select partition, "offset", try(decode(body)) as txt from hub_messages
), typed as (
    select *, coalesce(try(json_type(txt)) = 'OBJECT', false) as obj,
           try(json_type(txt, '$.messageId')) as mid_t, try(json_type(txt, '$.messageCount')) as cnt_t,
           try(json_type(txt, '$.deviceId')) as dev_t, try(json_type(txt, '$.temperature')) as t_t,
           try(json_type(txt, '$.humidity')) as h_t, try(json_type(txt, '$.timestamp')) as ts_t,
           try(json_type(txt, '$.prediction')) as pred_t, try(json_type(txt, '$.probability')) as prob_t
    from msg
), vals as (
    select *,
           case when obj and mid_t in ('BIGINT', 'UBIGINT') then try(json_extract(txt, '$.messageId')::bigint) end as mid_l,
           case when obj and cnt_t in ('BIGINT', 'UBIGINT') then try(json_extract(txt, '$.messageCount')::bigint) end as cnt_l,
           case when obj and pred_t in ('BIGINT', 'UBIGINT') then try(json_extract(txt, '$.prediction')::bigint) end as pred_l,
           case when obj and t_t in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract(txt, '$.temperature')::double end as t,
           case when obj and h_t in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract(txt, '$.humidity')::double end as h,
           case when obj and prob_t in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract(txt, '$.probability')::double end as prob,
           case when obj and dev_t = 'VARCHAR' then json_extract_string(txt, '$.deviceId') end as dev,
           case when obj and ts_t = 'VARCHAR' then json_extract_string(txt, '$.timestamp') end as ts
    from typed
), ranged as (
    select *,
           case when mid_l between -2147483648 and 2147483647 then mid_l::int end as mid,
           case when cnt_l between -2147483648 and 2147483647 then cnt_l::int end as cnt,
           case when pred_l between -2147483648 and 2147483647 then pred_l::int end as pred
    from vals
)
select partition, "offset", mid as message_id, cnt as message_count, dev as device_name,
       t as temperature, h as humidity, ts as device_clock, pred as prediction, prob as probability,
       coalesce(txt <> '', false) and (
           not obj
           or (mid_t is not null and mid_t <> 'NULL' and mid is null)
           or (cnt_t is not null and cnt_t <> 'NULL' and cnt is null)
           or (pred_t is not null and pred_t <> 'NULL' and pred is null)
           or (t_t is not null and t_t <> 'NULL' and t is null)
           or (h_t is not null and h_t <> 'NULL' and h is null)
           or (prob_t is not null and prob_t <> 'NULL' and prob is null)
           or (dev_t is not null and dev_t <> 'NULL' and dev is null)
           or (ts_t is not null and ts_t <> 'NULL' and ts is null)
       ) as malformed
from ranged
