{snapshots_of listing}
