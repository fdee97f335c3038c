-- Each encounter row on the day it starts and, if that is another, on the day it stops.
SELECT *, unnest(list_distinct([start_ts::DATE, stop_ts::DATE])) AS load_date
FROM encounters
