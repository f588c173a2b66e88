WITH readable AS (
    SELECT * FROM typed_counters WHERE NOT (unreadable[1] OR unreadable[4] OR unreadable[5])
), last_of_each_moment AS (
    SELECT * FROM readable
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY store_id, read_at)
)
SELECT this.reading_id, this.store_id, base.reading_id AS baseline_id,
    (epoch_us(this.read_at) - epoch_us(base.read_at)) / 1e6 AS span_seconds,
    this.total_arrivals < base.total_arrivals AS was_reset,
    this.total_arrivals - if(was_reset, 0, base.total_arrivals) AS arrivals,
    if(arrivals > 0, (this.total_wait - if(was_reset, 0, base.total_wait)) / arrivals, 0)
        AS avg_wait,
    if(arrivals > 0, (this.total_age - if(was_reset, 0, base.total_age)) / arrivals, 0) AS avg_age
FROM readable AS this
ASOF JOIN last_of_each_moment AS base
    ON base.store_id = this.store_id AND this.read_at - INTERVAL 1 HOUR >= base.read_at
