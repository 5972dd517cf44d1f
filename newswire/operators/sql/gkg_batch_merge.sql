-- One row per record id: the copy from the latest batch.
SELECT DISTINCT ON (gkgrecordid) * FROM gkg ORDER BY gkgrecordid, batch_ts DESC
