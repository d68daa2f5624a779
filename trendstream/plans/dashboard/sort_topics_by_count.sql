SELECT topic, times, row_number() OVER (ORDER BY times, topic) AS place FROM topic_totals
