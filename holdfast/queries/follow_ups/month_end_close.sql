SELECT
    m.calendar_month,
    (SELECT count(*) FROM closed_fact_customer_month WHERE calendar_month = m.calendar_month) AS n_customers,
    (SELECT count(*) FROM closed_fact_customer_month WHERE calendar_month = m.calendar_month AND is_active) AS n_active,
    (SELECT count(*) FROM closed_dim_customer WHERE signup_month = m.calendar_month) AS n_signups,
    coalesce((SELECT sum(c.lifetime_months) FROM closed_dim_customer AS c WHERE signup_month = m.calendar_month), 0)
        ::BIGINT AS lifetime_months,
    coalesce((
        SELECT sum(mrr_delta) FROM closed_fact_subscription_event WHERE date_trunc('month', event_date) = m.calendar_month
    ), 0)::BIGINT AS event_mrr_delta,
    coalesce((SELECT sum(mrr) FROM closed_customer_month_mrr WHERE calendar_month = m.calendar_month), 0)
        ::BIGINT AS held_mrr,
    coalesce((
        SELECT max_by(w.ending_mrr, w.month) FROM closed_mrr_waterfall AS w
        WHERE w.month <= strftime(m.calendar_month, '%Y-%m')
    ), 0) AS ending_mrr
FROM closed_reporting_months AS m
