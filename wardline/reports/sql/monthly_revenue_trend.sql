with months as (
    select strftime(payment_date, '%Y-%m') as payment_month, sum(total_amount) as amount,
           row_number() over (order by payment_month) as place
    from billing
    where payment_date is not null
    group by 1
)
select this.payment_month, this.amount::decimal(24, 2) as monthly_total,
       sum(past.amount)::decimal(24, 2) as running_total,
       round(
           (sum(past.amount) filter (past.place > this.place - 3) * 1000)::hugeint // least(count(*), 3) * 0.001, 2
       )::decimal(24, 2) as moving_avg_3month
from months this join months past on past.place <= this.place
group by 1, 2
