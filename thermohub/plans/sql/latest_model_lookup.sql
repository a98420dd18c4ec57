-- Newest version of each model name (names compared exactly, versions as numbers).
select name, arg_max(version, version) as version, arg_max(features, version) as features,
       arg_max(coefficients, version) as coefficients, arg_max(intercept, version) as intercept,
       arg_max(registered_at, version) as registered_at
from model_registry
group by name
