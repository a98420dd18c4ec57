-- Device message numbers of the read attempts that pass the start/stop gate.
with cmds as (
    select device_id, command_time, arg_max(command, command_id) as command
    from device_commands where command in ('start', 'stop')
    group by 1, 2
), gated as (
    select s.sample_id, s.device_id, s.sampled_at, s.temperature, s.humidity, c.command
    from sensor_samples s
    asof left join cmds c on s.device_id = c.device_id and c.command_time <= s.sampled_at
), kept as (
    select * from gated where command is null or command = 'start'
)
select sample_id, device_id, sampled_at,
       (row_number() over (partition by device_id order by sampled_at, sample_id) - 1
        + case when starts_with(device_id, 'pi-th-') then 1 else 0 end)::bigint as message_number,
       temperature is null or humidity is null as failed
from kept
