SELECT statusid, status FROM finish_status
