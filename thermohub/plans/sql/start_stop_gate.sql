-- Samples taken while the device's latest start/stop command at or before them is not 'stop'.
with cmds as (
    select device_id, command_time, arg_max(command, command_id) as command
    from device_commands where command in ('start', 'stop')
    group by 1, 2
), gated as (
    select s.sample_id, s.device_id, s.sampled_at, s.temperature, s.humidity, c.command
    from sensor_samples s
    asof left join cmds c on s.device_id = c.device_id and c.command_time <= s.sampled_at
)
select sample_id, device_id, sampled_at, temperature, humidity
from gated where command is null or command = 'start'
