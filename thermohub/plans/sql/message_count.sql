-- Messages received per device before parsing, repeats included.
select system_properties['iothub-connection-device-id'] as device_id,
       count(*) as n_messages,
       count(*) filter (where input_name = 'telemetryInput') as n_telemetry_input
from hub_messages
group by 1
