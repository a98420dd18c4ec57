-- One row per message identity, the first delivery by arrival order.
with rows_ as (
    select system_properties['iothub-connection-device-id'] as device_id, system_properties['message-id'] as message_id,
           partition, "offset", enqueued_time, body
    from hub_messages
), keyed as (
    select *, case when device_id is not null and message_id is not null
                   then 'id|' || device_id || '|' || message_id
                   else 'pos|' || partition || '|' || "offset" end as identity
    from rows_
)
select device_id, message_id, partition, "offset", enqueued_time, body
from (
    select *, row_number() over (partition by identity order by enqueued_time, partition, "offset") as rn from keyed
)
where rn = 1
