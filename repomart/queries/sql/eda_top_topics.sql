SELECT * FROM mart_topics_frequency WHERE rank <= 20
