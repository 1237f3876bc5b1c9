"""A small labelled table of made-up URLs for the URL filter.

Unwanted ones advertise, track, gamble, sell drugs, spread malware or show
adult content; the others are ordinary sites of many kinds. All end in the same
reserved name, so that no real ending speaks for or against a site.
"""

BLOCKED = """
http://online-casino.test/slots/win
https://casino-bonus.test/jackpot
http://royalcasino.test/play
https://www.poker-bets.test/free
http://sports-betting.test/odds
https://freebets.test/bonus
http://bet-now.test/win
https://lucky-slots.test/spin
http://win-prizes.test/claim
https://www.cheap-meds.test/buy
http://discount-pills.test/order
https://pills-online.test/cheap
http://cheapviagra.test/buy-now
https://pharmacy-cheap.test/no-prescription
http://adult-videos.test/watch
https://www.adultchat.test/live
http://xxx-cams.test/girls
https://porn-tube.test/free
http://sexcams.test/xxx
https://hot-singles.test/dating
http://ads-server.test/click
https://ad-tracker.test/pixel
http://tracking-ads.test/banner
https://www.popup-ads.test/click
http://clicktrack.test/redirect
https://spam-links.test/seo
http://linkfarm.test/backlinks
https://www.spamblog.test/seo
http://content-farm.test/page
https://malware-download.test/setup.exe
http://free-cracks.test/keygen
https://warez-serial.test/crack
http://phishing-login.test/account
https://verify-account.test/password
http://replica-watches.test/cheap
https://payday-loans.test/fast-cash
http://crypto-doubler.test/profit
https://get-rich-quick.test/money
http://roulette-royale.test/tables/live
https://blackjack-online.test/
http://jackpot-city-games.test/en/register
https://www.slotmachines.test/free-spins
http://bingo-bonus.test/deposit
https://m.livebetting.test/football/odds
http://sportsbook-deals.test/signup
https://betting-tips.test/today
http://www.lottery-winner.test/claim-prize
https://gambling-club.test/vip
http://buy-tramadol.test/no-rx
https://viagra-shop.test/order/12
http://www.cialis-generic.test/discount
https://diet-pills.test/lose-weight-fast
http://steroids-online.test/cart
https://meds-without-prescription.test/
http://miracle-cure.test/buy-now
https://www.nude-girls.test/gallery/3
http://sexchat.test/live
https://erotic-movies.test/watch/88
http://milf-porn.test/videos
https://escorts-tonight.test/city
http://www.xxxvideos.test/hd
https://adult-dating.test/join
http://banner-exchange.test/ad.js
https://adserver.test/click?id=8
http://www.adclicks.test/redirect/774
https://pixel-tracker.test/collect
http://track-visitors.test/beacon.gif
https://popunder.test/serve
http://affiliate-clicks.test/go/91
https://cheap-backlinks.test/buy
http://seo-spam.test/links/2
https://www.link-exchange-farm.test/
http://article-spinner.test/posts/551
https://free-traffic.test/bot
http://download-crack.test/photoshop-keygen
https://www.free-serials.test/activator.exe
http://warez-downloads.test/full-version
https://trojan-host.test/update.exe
http://virus-alert.test/scan-now
https://secure-login-verify.test/bank/account
http://account-suspended.test/confirm-password
https://www.wallet-recovery.test/seed-phrase
http://free-giftcards.test/claim
https://iphone-winner.test/prize
http://fake-rolex.test/cheap-watches
https://replica-handbags.test/sale
http://instant-loans.test/no-credit-check
https://www.fast-cash-loan.test/apply
http://bitcoin-doubler.test/invest
https://easy-money.test/work-from-home
http://forex-profits.test/robot
https://hot-stock-tips.test/rich
""".split()

ALLOWED = """
https://www.university.test/courses/42
http://library.test/catalogue/search
https://news.test/world/2024/story.html
https://weather.test/forecast/paris
http://recipes.test/soups/leek-and-potato
https://docs.test/guide/install.html
http://museum.test/visit/opening-hours
https://www.cityhall.test/services
https://gardening.test/tips
http://school.test/timetable
https://forum.test/thread/9310
http://wiki.test/wiki/Physics
https://m.football.test/results
http://hospital.test/contact
https://www.railways.test/de/fahrplan
http://bookshop.test/fr/livres
https://science.test/articles/77
http://theatre.test/programme
https://hiking.test/routes/north
https://music.test/albums/1974
https://open-data.test/datasets/12
http://park-trails.test/map
https://home-repair.test/doors
http://old-maps.test/europe
https://codehost.test/owner/project/issues/18
https://codehost.test/tools/compiler/blob/main/README.md
https://git.kernelwork.test/tree/drivers/net
https://packages.test/project/requests/
https://api.devportal.test/v2/reference
https://developer.browser.test/docs/Web/JavaScript
https://questions.test/questions/11227809/why-is-it-faster
https://www.database.test/docs/current/sql-select.html
https://datatools.test/docs/latest/streaming-guide
https://blog.cloudhost.test/2023/05/scaling-storage
https://status.mailservice.test/
https://www.spaceagency.test/missions/mars
https://climate.ocean.test/data/temperature
https://www.health.test/topics/vaccines
https://www.parliament.test/bills/2021/114
https://tax.government.test/forms/income
https://www.statistics.test/population/census
https://police.test/report-a-crime
https://www.embassy.test/visa/requirements
https://courts.test/opinions/22-148.pdf
https://en.encyclopedia.test/wiki/Roman_Empire
https://de.encyclopedia.test/wiki/Berlin
https://dictionary.test/define/serendipity
https://preprints.test/abs/1706.03762
https://www.journal.test/articles/s41586-020-2649-2
https://www.medicine.test/pubs/31452104
https://archive.test/details/texts
https://cs.college.test/people/faculty
https://physics.institute.test/research/quantum
https://www.academy.test/math/algebra
https://learn.test/course/machine-learning
https://kids.test/stories/the-brown-bear
https://www.broadcaster.test/news/business-5531
https://www.dailypaper.test/politics/election-results
https://www.thetimes.test/culture/books/review
https://magazine.test/2019/03/long-read
https://radio.test/shows/morning
https://podcasts.test/episode/204
https://videos.test/watch?v=a81
https://films.test/title/tt0111161/
https://photos.test/albums/summer
https://games.chess.test/learn/openings
https://www.olympics.test/athletes
https://cricket.test/series/scorecard
https://tennis.test/rankings
https://running.test/marathon-training-plan
https://www.bicycles.test/road/endurance
https://www.furniture.test/products/bookcase
https://shop.outdoor.test/tents
https://www.clothing.test/women/coats
https://electronics.test/laptops/14-inch
https://supermarket.test/groceries/bread
https://www.carmaker.test/models/electric
https://used-cars.test/listings/hatchback
https://www.airline.test/flights/check-in
https://hotels.test/rome/centre
https://travel.test/guides/japan
https://maps.test/directions
https://www.busline.test/tickets
https://restaurant.test/menu
https://coffee.test/brewing/espresso
https://www.winery.test/tours
https://baking.test/sourdough
https://www.bank.test/savings
https://insurance.test/home/quote
https://exchange.finance.test/quote/index
https://pension.test/calculator
https://www.realestate.test/houses/for-rent
https://jobs.test/search/engineer
https://careers.company.test/openings/nurse
https://www.consulting.test/about-us
https://lawfirm.test/people
https://architects.test/projects/bridge
https://plumbing.test/services/boiler
https://www.energy.test/solar/panels
https://farming.test/crops/wheat
https://www.veterinary.test/cats
https://birds.test/species/kingfisher
https://zoo.test/animals/otters
https://botanic-garden.test/events
https://www.charity.test/donate
https://volunteers.test/sign-up
https://church.test/services/sunday
https://www.orchestra.test/concerts/season
https://gallery.test/exhibitions/monet
https://poetry.test/poems/autumn
https://crafts.test/knitting/patterns
https://www.woodworking.test/plans/table
https://astronomy.test/pictures/ap230104.html
https://geology.test/rocks/granite
https://history.test/ancient/egypt
https://www.genealogy.test/records/1881
https://languages.test/spanish/verbs
https://translate.test/
https://mail.test/inbox
https://calendar.test/month
https://support.phonemaker.test/kb/HT201222
https://community.printer.test/t/paper-jam/812
https://lists.opensource.test/archives/dev/2020-May/
https://www.standards.test/rfc/rfc2616.txt
https://fonts.test/serif
https://parenting.test/toddlers/sleep
https://www.dentist.test/appointments
https://fitness.test/yoga
https://mentalhealth.test/anxiety
https://neighbours.blogs.test/2011/07/street-party.html
https://jane.homepage.test/
https://www.smallshop.test/contact.html
https://www.stadtwerke.test/strom/tarife
https://mairie.test/vie-pratique
https://ayuntamiento.test/tramites
https://noticias.test/deportes
https://zeitung.test/wirtschaft/artikel-4711
https://cuisine.test/recettes/tarte
""".split()
