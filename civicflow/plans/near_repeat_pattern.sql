with i as (
  select distinct crime_id id, offense_category c, cast(try_strptime(incident_date, '%m/%d/%Y') as date) d, x100 / 100 x, y100 / 100 y
  from crime_reports where snapshot = 2 and offense_category is not null and x100 > 0 and y100 > 0 and try_strptime(incident_date, '%m/%d/%Y') is not null),
pairs as (
  select a.c, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) far, abs(a.d - b.d) apart from i a join i b on a.c = b.c and a.id < b.id),
bands as (select c, greatest(1, ceil(far / 400)) f, greatest(1, ceil(apart / 7)) t from pairs),
grid as (select c, f.f, t.t from (select distinct c from bands), range(1, 5) f(f), range(1, 5) t(t)),
counted as (
  select g.c, g.f, g.t, count(*) filter (b.f = g.f and b.t = g.t) o, count(*) filter (b.f = g.f)::double * count(*) filter (b.t = g.t) / count(*) e
  from grid g join bands b on b.c = g.c group by all)
select c offense_category, cast(f * 400 as int) distance_to, cast(t * 7 as int) days_to, o observed, e expected, case when e > 0 then o / e end ratio from counted
