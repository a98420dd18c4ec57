-- Each period between a stop and the next start of a device, with the messages sent in it.
with cmds as (
    select device_id, command_time, arg_max(command, command_id) as command
    from device_commands where command in ('start', 'stop')
    group by 1, 2
), stops as (
    select device_id, command_time as stopped_at
    from (select *, lag(command) over (partition by device_id order by command_time) as before from cmds)
    where command = 'stop' and before is distinct from 'stop'
), periods as (
    select s.device_id, s.stopped_at,
           (select min(c.command_time) from cmds c
            where c.device_id = s.device_id and c.command = 'start' and c.command_time > s.stopped_at) as restarted_at
    from stops s
), sent as (
    select distinct partition, "offset", system_properties['iothub-connection-device-id'] as device_id,
           coalesce(created_time, enqueued_time) as t
    from hub_messages
)
select p.device_id, p.stopped_at, p.restarted_at, count(m.t) as n_messages, max(m.t) as last_sent
from periods p
left join sent m on m.device_id = p.device_id and m.t >= p.stopped_at and (p.restarted_at is null or m.t < p.restarted_at)
group by 1, 2, 3
