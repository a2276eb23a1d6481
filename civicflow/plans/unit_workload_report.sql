with pings as (
  select distinct trim(unit_code, ' ') u, log_id, logged_at, status from vehicle_log where unit_code is not null and logged_at is not null),
held as (select u, status, logged_at a, coalesce(lead(logged_at) over (partition by u order by logged_at, log_id, status nulls first), logged_at) b from pings),
pieces as (select u, status, a, b, unnest(generate_series(date_trunc('month', a), b, interval 1 month)) m from held),
hours as (
  select u, strftime(m, '%Y-%m') m, status, sum(epoch_us(least(b, m + interval 1 month)) - epoch_us(greatest(a, m))) / 3.6e9 h
  from pieces where m <= a or b > m group by all),
calls as (
  select trim(unit_code, ' ') u, strftime(logged_at, '%Y-%m') m, status, count(distinct incident_id) n
  from vehicle_log where unit_code is not null and logged_at is not null group by all)
select h.u unit_code, h.m "month", h.status, h.h as "hours", coalesce(n, 0) calls
from hours h left join calls c on c.u = h.u and c.m = h.m and c.status is not distinct from h.status
