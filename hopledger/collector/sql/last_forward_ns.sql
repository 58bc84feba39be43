-- The time of the newest stored forward.
SELECT coalesce(max(time_ns), 0) AS cursor_ns FROM forwards
