"""Addresses that are not in the URL filter's labelled table, to choose its
threshold and to test it. The unwanted ones are made up for the test."""

ORDINARY = """
https://github.com/apache/spark
https://www.nasa.gov/missions
https://en.wikipedia.org/wiki/Alan_Turing
https://docs.python.org/3/library/json.html
https://stackoverflow.com/questions/tagged/sql
https://www.bbc.co.uk/news/world
https://www.nytimes.com/section/science
https://arxiv.org/list/cs.CL/recent
https://www.nature.com/articles
https://www.who.int/health-topics
https://europa.eu/youreurope/citizens
https://www.gov.uk/browse/driving
https://www.mit.edu/research
https://www.stanford.edu/academics
https://news.ycombinator.com/item?id=1
https://www.amazon.com/books
https://www.ikea.com/gb/en/cat/chairs
https://www.imdb.com/chart/top
https://www.spiegel.de/wissenschaft
https://www.lemonde.fr/international
https://elpais.com/cultura
https://www.bahn.de/angebot
https://www.louvre.fr/en/visit
https://developer.mozilla.org/en-US/docs/Web/CSS
https://pypi.org/project/numpy
https://kubernetes.io/docs/concepts
https://www.postgresql.org/about
https://www.allrecipes.com/recipe/10813
https://www.nationalgeographic.com/animals
https://www.weather.gov/forecastmaps
https://www.loc.gov/collections
https://www.fifa.com/tournaments
https://medium.com/tag/design
https://www.reddit.com/r/askscience
https://www.microsoft.com/en-us/windows
https://www.apple.com/iphone
https://www.toyota.com/corolla
https://www.booking.com/city/it/rome.html
https://www.khanacademy.org/math
https://www.gutenberg.org/ebooks/1342
""".split()

UNWANTED = """
https://www.mega-casino.example/lobby
http://slots-palace.example/bonus
https://texas-poker.example/rooms
http://betking.example/odds/today
https://online-betting.example/live
http://jackpot-wins.example/spin
https://cheap-viagra-pills.example/order
http://online-pharmacy-meds.example/buy
https://buy-pills.example/xanax
http://weightloss-pills.example/offer
https://free-porn-clips.example/watch
http://xxx-girls.example/gallery
https://live-sex-cams.example/chat
http://adult-singles.example/join
https://ads.clickserve.example/banner
http://tracker-pixel.example/beacon
https://adclick-redirect.example/go
http://popup-adserver.example/serve
https://buy-backlinks.example/seo
http://spam-articles.example/links
https://cracked-software.example/keygen.exe
http://serial-keys.example/crack
https://malware-update.example/setup.exe
http://bank-login-verify.example/password
https://confirm-account.example/login
http://claim-your-prize.example/winner
https://replica-rolex-watches.example/sale
http://payday-cash-loans.example/apply
https://double-your-bitcoin.example/invest
http://quick-money-rich.example/profit
""".split()
