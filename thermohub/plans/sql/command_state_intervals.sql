-- On and off intervals of each device from its start/stop commands.
with cmds as (
    select device_id, command_time, arg_max(command, command_id) as command
    from device_commands where command in ('start', 'stop')
    group by 1, 2
), states as (
    select device_id, command_time, case when command = 'start' then 'on' else 'off' end as state,
           lag(case when command = 'start' then 'on' else 'off' end, 1, 'on')
               over (partition by device_id order by command_time) as prev_state
    from cmds
), changes as (
    select device_id, state, command_time as valid_from from states where state <> prev_state
), intervals as (
    select device_id, state, valid_from,
           lead(valid_from) over (partition by device_id order by valid_from) as valid_to
    from changes
), initial as (
    select d.device_id, 'on' as state, null::timestamptz as valid_from, min(c.valid_from) as valid_to
    from (select distinct device_id from cmds) d left join changes c using (device_id)
    group by d.device_id
)
select device_id, state, valid_from, valid_to from initial
union all
select device_id, state, valid_from, valid_to from intervals
