-- Per device: rows exported twice and messages sent more than once.
with rows_ as (
    select system_properties['iothub-connection-device-id'] as device_id,
           system_properties['message-id'] as message_id, partition, "offset"
    from hub_messages
), positions as (
    select device_id, partition, "offset", count(*) as n, any_value(message_id) as message_id
    from rows_ group by 1, 2, 3
)
select device_id,
       sum(n)::bigint as n_rows,
       count(*) as n_positions,
       (sum(n) - count(*))::bigint as n_repeats,
       count(distinct message_id) as n_ids,
       count(message_id) - count(distinct message_id) as n_resends,
       count(*) - count(message_id) as n_no_id
from positions
group by 1
