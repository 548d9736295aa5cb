-- One row per calendar day; the fiscal year starts on the first Sunday of a calendar year.
WITH days AS (
  SELECT unnest(generate_series(DATE '2015-01-04',
    (SELECT max(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) + 370 FROM shop_orders), INTERVAL 1 DAY))::DATE AS calendar_date
), weeks AS (
  SELECT calendar_date, (calendar_date - CAST(dayofweek(calendar_date) AS INT))::DATE AS week_sunday FROM days
), sundays AS (
  SELECT year(d) AS y, min(d) AS first_sunday
  FROM (SELECT unnest(generate_series(DATE '2014-01-01', DATE '2035-12-31', INTERVAL 1 DAY))::DATE AS d)
  WHERE dayofweek(d) = 0 GROUP BY 1
)
SELECT calendar_date, date_trunc('week', calendar_date)::DATE AS week_monday, week_sunday,
  date_trunc('month', calendar_date)::DATE AS month_start, last_day(calendar_date) AS month_end,
  date_trunc('quarter', calendar_date)::DATE AS quarter_start, date_trunc('year', calendar_date)::DATE AS year_start,
  CAST(month(calendar_date) AS INT) AS month, CAST(quarter(calendar_date) AS INT) AS quarter,
  CAST(year(calendar_date) AS INT) AS year, CAST(weekofyear(calendar_date) AS INT) AS iso_week,
  CAST(dayofweek(calendar_date) AS INT) AS day_of_week, dayname(calendar_date) AS day_name,
  dayofweek(calendar_date) IN (0, 6) AS is_weekend, first_sunday AS fiscal_year_start
FROM weeks JOIN sundays ON y = year(week_sunday)
