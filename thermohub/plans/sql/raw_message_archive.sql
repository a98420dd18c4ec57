-- The Avro archive read back holds every envelope unchanged.
select body, partition, "offset", enqueued_time, created_time, source, input_name, properties, system_properties
from hub_messages
