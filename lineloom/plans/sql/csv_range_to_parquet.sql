SELECT p_partkey, p_name, p_size FROM part WHERE p_size > 20 AND p_size < 65
