-- After both streams are read: samples whose device's latest command at or before them is not 'stop'.
select s.sample_id, s.device_id, s.sampled_at, s.temperature, s.humidity
from sensor_samples s
where coalesce((
    select arg_max(c.command, (c.command_time, c.command_id))
    from device_commands c
    where c.device_id = s.device_id and c.command_time <= s.sampled_at and c.command in ('start', 'stop')
), 'start') = 'start'
