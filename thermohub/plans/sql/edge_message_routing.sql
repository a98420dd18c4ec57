-- Each message delivered to every route whose source pattern matches its source path.
select m.partition, m."offset", m.source, r.name as route_name, r.destination
from hub_messages m
join message_routes r
  on m.source is not null
 and ((not ends_with(r.source_pattern, '*') and m.source = r.source_pattern)
      or (ends_with(r.source_pattern, '*')
          and starts_with(m.source, left(r.source_pattern, length(r.source_pattern) - 1))))
