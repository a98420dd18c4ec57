-- Every message split into usable readings and rejects with the first failing reason.
with msg as (
    select partition, "offset", system_properties['iothub-connection-device-id'] as device_id,
           try(decode(body)) as txt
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
)
select partition, "offset", device_id, t as temperature, h as humidity, reason is null as valid, reason
from reasoned
