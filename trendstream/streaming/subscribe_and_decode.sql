SELECT feed, msg_partition, msg_offset, line FROM log_lines WHERE feed IN ('web', 'app')
