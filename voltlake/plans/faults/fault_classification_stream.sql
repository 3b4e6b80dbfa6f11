WITH accepted AS (
    SELECT sample_id, device_id, sampled_at, current_a, power_kw, fluctuation
    FROM complete_samples
    QUALIFY sampled_at > coalesce(
        max(sampled_at) OVER (
            PARTITION BY device_id ORDER BY received_at, sample_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ),
        '-infinity'
    )
),
linked AS (
    SELECT *, lag(power_kw) OVER (PARTITION BY device_id ORDER BY sampled_at) AS before
    FROM accepted
)
SELECT
    sample_id,
    device_id,
    CASE
        WHEN abs(power_kw - before) / greatest(before, 1) > 0.5 THEN 3
        WHEN before IS NOT NULL AND fluctuation < -10 THEN 3
        WHEN current_a > 500 THEN 2
        WHEN before IS NOT NULL AND fluctuation < -5 THEN 1
        ELSE 0
    END AS fault_num,
    ['normal', 'unstable', 'bad', 'blackout'][fault_num + 1] AS fault_indicator
FROM linked
