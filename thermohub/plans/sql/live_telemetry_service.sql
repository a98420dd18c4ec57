-- Per arrival day: messages archived, expired after 7,200 seconds offline, rejected and stored.
with msg as (
    select enqueued_time, created_time, try(decode(body)) as txt
    from hub_messages
), typed as (
    select *, coalesce(try(json_type(txt)) = 'OBJECT', false) as obj,
           try(json_type(txt, '$.temperature')) as t_t, try(json_type(txt, '$.humidity')) as h_t
    from msg
), vals as (
    select *,
           case when obj and t_t in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract(txt, '$.temperature')::double end as t,
           case when obj and h_t in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract(txt, '$.humidity')::double end as h
    from typed
), reasoned as (
    select *,
           case
               when txt is null or txt = '' then 'empty_body'
               when not obj or (t_t not in ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
                            or (h_t not in ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) then 'malformed'
               when t is null or h is null then 'missing_field'
               when isnan(t) or isnan(h) then 'not_a_number'
           end as reason
    from vals
), sorted_out as (
    select cast(timezone('UTC', enqueued_time) as date) as day,
           coalesce(enqueued_time - created_time > interval 7200 seconds, false) as expired, reason
    from reasoned
)
select day, count(*) as n_archived, count(*) filter (expired) as n_expired,
       count(*) filter (not expired and reason is not null) as n_rejected,
       count(*) filter (not expired and reason is null) as n_stored
from sorted_out
group by day
