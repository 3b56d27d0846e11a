{snapshots_of host}
