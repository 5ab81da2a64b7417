SELECT min(status) OVER () AS run_status, * FROM gates
