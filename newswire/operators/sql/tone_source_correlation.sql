-- Pearson correlation of tone and sources, null when degenerate; count and means.
SELECT CASE WHEN count(*) < 2 OR stddev_samp(avgtone) = 0 OR stddev_samp(numsources) = 0 THEN NULL
            ELSE covar_samp(avgtone, numsources) / (stddev_samp(avgtone) * stddev_samp(numsources)) END
         AS correlation,
       CAST(count(*) AS BIGINT) AS events, avg(avgtone) AS avg_tone, avg(numsources) AS avg_sources
FROM news_events WHERE avgtone IS NOT NULL AND numsources IS NOT NULL
