SELECT * FROM ({host_mart_before infinity})
