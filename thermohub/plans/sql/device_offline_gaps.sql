-- Silences over 600 s between a device's consecutive distinct arrival times.
with times as (
    select distinct system_properties['iothub-connection-device-id'] as device_id, enqueued_time
    from hub_messages
    where system_properties['iothub-connection-device-id'] is not null
), paired as (
    select device_id, lag(enqueued_time) over (partition by device_id order by enqueued_time) as gap_start,
           enqueued_time as gap_end
    from times
)
select device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 as gap_seconds
from paired
where gap_start is not null and (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 600
