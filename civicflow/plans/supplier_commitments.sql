with named as (
  select 'c' k, company_name s, replace(contract_value, '$', '') v, effective_date a, expiration_date b from (select distinct supplier_contracts.* from finance_records where supplier_contracts is not null)
  union all
  select 'a', supplier, agreement_limit, start_date, end_date from (select distinct purchase_agreements.* from finance_records where purchase_agreements is not null)),
clean as (
  select k, upper(replace(regexp_replace(trim(s, e' \t\n\r'), '\.+$', ''), ',', '')) s, try_cast(nullif(v, 'NaN') as decimal(28, 2)) v,
    try_cast(nullif(a, 'NaN') as date) a, try_cast(nullif(b, 'NaN') as date) b from named where s != 'NaN'),
running as (select *, coalesce(a <= date '2026-07-01' and (b is null or b >= date '2026-07-01'), false) r from clean where s != '')
select s supplier, count(*) filter (r and k = 'c') contracts, cast(coalesce(sum(v) filter (r and k = 'c'), 0) as decimal(28, 2)) contract_total,
  count(*) filter (r and k = 'a') agreements, cast(coalesce(sum(v) filter (r and k = 'a'), 0) as decimal(28, 2)) agreement_total, min(b) filter (r) next_end
from running group by s
