with ends as (
  select unnest(generate_series(date_trunc('month', min(fetched_at)), date_trunc('month', max(fetched_at)), interval 1 month)) + interval 1 month e from service_issues),
shown as (
  select e, id, status, request_type.title t, case when created_at != 'NaN' then cast(left(created_at, 19) as timestamp) end c
  from ends join service_issues on fetched_at < e qualify fetched_at = max(fetched_at) over (partition by e, id)),
issues as (select e, id, min(t) t, min(c) c from shown group by e, id having not coalesce(bool_or(status in ('Closed', 'Archived')), false))
select strftime(e - interval 1 day, '%Y-%m') "month", t request_type, count(*) open_issues,
  quantile_disc((epoch_us(e) - epoch_us(c)) / 8.64e10, 0.5) median_age_days, max((epoch_us(e) - epoch_us(c)) / 8.64e10) oldest_age_days
from issues group by e, t
