SELECT sample_id, ts, epoch_us(ts) * 1000 AS time_unix_nano FROM distinct_samples
